"""DataFrame-to-DataFrame operators; they compose with ``DataFrame.transform`` and take key,
time and value columns, weights and thresholds as keyword arguments."""
