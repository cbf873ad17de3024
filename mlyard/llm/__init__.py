"""Operators that turn crawled text into language-model training data.

Each module holds one operator with its own general interface and the thin
job, a function of ``(spark, folder)``, that applies it to a whole table:

* ``quality``       threshold rules on length, symbols, stop words and lines
* ``similar``       documents with nearly equal shingle sets, as linked groups
* ``secrets``       credentials found by pattern and by compression novelty
* ``decontaminate`` benchmark passages inside documents
* ``mixing``        sources mixed to target weights
* ``language``      language identification with string kernels
* ``archive``       web archives of zstandard frames with a shared dictionary
* ``passages``      long passages repeated across documents
* ``surrogates``    personal data replaced by consistent stand-ins
* ``urls``          allow and block rules carried over redirects and aliases
* ``repeats``       phrases that a text repeats over and over
* ``neighbours``    nearest vectors by cosine, with vantage-point trees
* ``dialogues``     common openings of conversations, as a prefix trie
"""
