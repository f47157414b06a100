"""DataFrame -> DataFrame operators for hourly series: top-1 per group, time
lags on a gapless grid, interval expansion, null-safe set difference, scores
and the versioned table store."""
