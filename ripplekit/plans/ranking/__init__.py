"""Jobs that rank vertices with PageRank and HITS."""
