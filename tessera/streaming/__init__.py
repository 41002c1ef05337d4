"""Structured Streaming forms of the jobs: the same decoders and aggregates over ``readStream``.

Each function takes a streaming DataFrame (a ``kafka`` source, or a file source
with the landed column layout) and starts a query whose progress lives in a
checkpoint folder, so a restarted job resumes without loss or duplicate output.
"""
