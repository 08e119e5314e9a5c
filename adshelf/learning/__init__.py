"""Models fitted to traffic data: CTR priors, click prediction, forecasting, segmentation and lift estimation."""
