"""Document and page filters: URL rules, secret scanning, toxicity and benchmark contamination."""
