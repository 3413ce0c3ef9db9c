"""DataFrame-to-DataFrame building blocks: cleaning, FX lookup and conversion, roll-ups and windows
over reduced series, question labels, quality counts, sketches and keyed merges."""
