"""Models fitted to mention data: forecasting, classification, segmentation, anomaly detection."""
