"""DataFrame-to-DataFrame transformations; each works on batch and streaming input unless noted."""
