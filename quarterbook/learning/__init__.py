"""Models trained on warehouse data: forecasts, restatement risk, peer groups and concept labels."""
