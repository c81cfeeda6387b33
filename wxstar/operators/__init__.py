"""DataFrame-to-DataFrame operators: cleaning, keys, history, checks, runs,
spatial matching, approximate summaries and reshaping."""
