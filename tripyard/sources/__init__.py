"""Feed schemas, raw reads and versioned table writes."""
