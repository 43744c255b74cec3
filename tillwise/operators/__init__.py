"""DataFrame-to-DataFrame operators: cleaning, features, baskets, segmentation and evaluation."""
