"""Time series models: seasonal adjustment, forecasting, imputation and break detection."""
