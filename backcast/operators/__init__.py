"""DataFrame-to-DataFrame operators of the backtest: preparation, features,
forecasters, scoring, ranking and reports."""
