"""Market segmentation: cluster members by friendship links and trait similarity."""
