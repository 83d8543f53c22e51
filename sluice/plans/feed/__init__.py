"""The stock-loan feed: zipped daily CSV deliveries from brokers."""
