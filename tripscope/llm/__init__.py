"""Preparing text collections for language-model training.

* ``quality``       learned document quality scores
* ``main_text``     main text of web pages by template deduction
* ``topk``          exact nearest neighbours over a pivot-distance index
* ``neighbours``    approximate nearest neighbours by multi-probe hashing
* ``byte_bpe``      byte-level BPE encoding and streaming decoding
* ``near_copies``   near-duplicate groups from bottom-k sketches
* ``repeats``       removal of long repeated passages with suffix arrays
* ``packing``       best-fit packing of documents into training sequences
* ``token_files``   token ids in ORC files
* ``warc``          WARC archives, written and assembled again
* ``negatives``     hard negatives for pairs of like vectors
* ``conversations`` faults of conversations and their cheapest repair
* ``languages``     languages of texts by hyperdimensional profiles
* ``queries``       the jobs over a folder of input tables

Every operator takes and returns DataFrames; the numeric work runs in numpy on
Arrow batches inside Spark tasks.
"""
