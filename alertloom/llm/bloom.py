"""Re-export the Bloom filter shared by the corpus operators and the feed pipeline."""

from alertloom.operators.bloom import BITS_PER_KEY, MAX_FILTER_BYTES, BloomFilter

__all__ = ["BITS_PER_KEY", "MAX_FILTER_BYTES", "BloomFilter"]
