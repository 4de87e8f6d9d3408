"""Preparation of text corpora for language-model training: extraction, cleaning,
de-duplication, scoring, mixing and token output, each as a Spark job."""
