"""DataFrame-to-DataFrame stages of the segmentation work."""
