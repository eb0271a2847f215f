"""DataFrame-to-DataFrame operators: curation, preparation, statistics, models, evaluation."""
