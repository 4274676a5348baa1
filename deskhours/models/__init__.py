"""Models trained on the activity log: classification, clustering, forecasting and HMMs."""
