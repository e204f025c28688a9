"""Mining jobs: exploratory statistics, RFM segmentation, customer clustering, anomaly detection."""
