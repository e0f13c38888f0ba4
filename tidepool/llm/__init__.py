"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the queries that apply it to stored tables:
    token_codec      byte-level BPE ids of texts, and texts from ids
    vector_links     near-duplicate vectors by a refined neighbour graph
    contamination    passages that repeat evaluation items
    languages        language of a text
    licences         licence notices in texts
    token_lengths    token counts per text
    repeated_text    passages that occur earlier in the corpus
    page_text        main text of web pages
    shingle_links    documents with nearly the same word shingles
    text_quality     quality score of a text
"""
