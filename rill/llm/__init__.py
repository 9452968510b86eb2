"""Preparing text corpora for language-model training: duplicate removal,
filters, scoring, tokenisation and packing, each as a Spark job."""
