"""Operations that prepare large text corpora for training language models.

``warc`` (web archives), ``url_filter``, ``simhash`` (near-duplicates), ``toxicity``, ``shards``, ``top_k`` (vector
search), ``mixing`` (source weights), ``quality_model``, ``quality_rules``, ``bpe`` (tokens), ``prefixes`` (shared
conversation beginnings), ``whitening`` (of vectors) and ``repeats`` (passages that documents share) hold one operator each; ``queries`` applies them to the stored tables. Nothing outside this package imports it.
"""
