"""DataFrame-to-DataFrame operators: words, customers, statistics, histograms, ordering."""
