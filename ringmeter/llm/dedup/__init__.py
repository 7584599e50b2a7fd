"""Near-duplicate detection: ``sketches`` computes text signatures, and ``groups`` clusters similar texts."""
