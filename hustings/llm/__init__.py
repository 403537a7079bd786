"""Preparing a document corpus for language-model training: filtering,
de-duplication, decontamination, sharding, licence scans and tokenisation."""
