"""DataFrame-to-DataFrame steps of the segmentation jobs."""
