"""Operators that turn a large text corpus into training data for language models.

Nothing else in the library depends on this subpackage.

* ``language`` identifies languages from text, markup and URL;
* ``line_dedup``, ``suffix_dedup`` and ``jaccard_join`` deduplicate lines, passages and documents;
* ``secret_scan`` detects and masks credentials, and ``spelling`` groups spelling variants;
* ``fill_in_middle`` rearranges documents for fill-in-the-middle (FIM) training;
* ``byte_bpe``, ``packing``, ``sharding`` and ``token_store`` tokenize, pack, shuffle and store the remaining text;
* ``hamming_search`` and ``vector_search`` run nearest-neighbour search over embeddings.

Document DataFrames have ``doc_id`` and ``text`` columns; embedding DataFrames have ``vec_id`` and ``embedding``.
Operators that add columns overwrite existing columns of the same name and leave all others unchanged.
"""
