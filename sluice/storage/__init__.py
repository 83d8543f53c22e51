"""Storage for staged data, quarantined data, result tables and incrementally loaded tables."""
