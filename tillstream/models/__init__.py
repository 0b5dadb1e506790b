"""Models trained on bronze data: segmentation, forecasting, imputation, recommendations and anomaly detection."""
