"""DataFrame operators: candles, latest prices, dashboard analytics, feed
decoding and data-quality reports.  They do no I/O and never read the clock,
so batch jobs and streaming micro-batches share them."""
