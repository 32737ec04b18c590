"""Models trained on business data: forecasts, risk scores, segments and recommendations."""
