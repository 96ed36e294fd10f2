"""Models trained on order data: risk, loyalty, segmentation, recommendations and demand."""
