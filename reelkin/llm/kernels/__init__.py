"""Array kernels and binary codecs that run inside tasks. Spark handles partitioning and merging."""
