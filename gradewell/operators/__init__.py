"""DataFrame -> DataFrame operators: cleaning, quantiles, outliers, sampling, metrics."""
