"""Machine learning models for customer segmentation and product recommendations."""
