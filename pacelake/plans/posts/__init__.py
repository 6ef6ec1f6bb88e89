"""Fan post processing: messages, documents, language detection, translation, sentiment analysis and reports."""
