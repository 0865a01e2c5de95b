"""DataFrame operators: ordering, chunks, text preparation, vocabularies,
TF-IDF, LSI, similarity and score summaries."""
