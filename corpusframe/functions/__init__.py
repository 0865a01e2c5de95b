"""Column functions: tokenizer rules, stemmer, stop list, rounding."""
