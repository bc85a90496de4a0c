"""Text corpus preprocessing for language model training.

``exact_dedup``      exact deduplication, ignoring whitespace differences
``simhash``          near-duplicate document clustering
``passages``         detection and removal of passages duplicated across documents
``decontamination``  benchmark contamination detection
``quality``          quality classifier trained on labelled documents
``language_model``   text likelihood scoring with a small self-attention model
``unigram``          unigram baseline for the likelihood scores
``secret_scan``      detection of keys and passwords in text
``mixing``           sampling rates and ordering for each source's documents
``token_files``      token ids in Arrow files, ready for a training loop
``warc``             parsing of web archives into rows
``revisits``         resolution of WARC revisit ('not modified') records to the original pages
``jobs``             jobs that run these steps on a directory of tables

Documents are rows with an integer ``doc_id`` and a ``text``. In all modules, null text is treated
as empty, rows with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` are treated as
duplicates of one document. Invalid UTF-8 bytes are decoded as U+FFFD. Other columns may have any
name; the filters pass them through unchanged.
"""
