"""Extract metadata, structure and links from raw Markdown notes."""
