"""Models trained on the flow table: host clustering, threat scoring, load forecasting and flow anomaly detection."""
