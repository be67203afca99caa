"""Preparation of text for training language models: cleaning, labelling, de-duplicating,
searching, tokenising, packing, sharding and chat formatting of large document tables."""
