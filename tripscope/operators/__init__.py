"""DataFrame -> DataFrame steps of the segmentation, each usable on its own."""
