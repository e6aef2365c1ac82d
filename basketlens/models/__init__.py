"""Customer and line item models: segmentation, clustering, regression and score classifiers."""
