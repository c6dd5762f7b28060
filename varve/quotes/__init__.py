"""Stock quotes: from yearly fixed-width files to daily and monthly price candles."""
