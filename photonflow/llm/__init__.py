"""Text operators for preparing large training corpora: near-duplicates, contamination, quality,
repeated passages, chat windows, language, secrets, mixing and toxicity."""
