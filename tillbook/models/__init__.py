"""Models trained on order history: return risk, demand forecasting, segmentation and recommendations."""
