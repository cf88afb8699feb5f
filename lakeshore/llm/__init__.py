"""Operators that prepare text collections for training language models.

Each module holds one operator and the job that applies it to whole tables:

* ``decontamination``  - find and remove benchmark passages (suffix automaton)
* ``token_counts``     - count byte-level BPE tokens (batched array merging)
* ``packing``          - pack token ids into windows (dynamic programming)
* ``jaccard_join``     - link near duplicates (count-vector R-tree)
* ``fingerprints``     - compare documents by closed syncmers
* ``html_text``        - extract main text (container paths voted per host)
* ``url_filter``       - accept or reject URLs (character Markov models)
* ``quality``          - score quality (random-indexing word vectors)
* ``language``         - identify languages (conditional random field)
* ``ngram_lm``         - score texts (n-gram trie in Elias-Fano arrays)
* ``collocations``     - mine phrases whose words belong together (partitioned counting)
* ``line_dedup``       - drop lines that many documents share (sorted line hashes)
* ``hard_negatives``   - find near misses of another label (tree of split points)
"""
