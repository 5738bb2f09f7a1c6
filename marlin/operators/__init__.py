"""DataFrame-to-DataFrame operators: cleaning, aggregation, statistics, features, models, evaluation."""
