"""Remove passages that occur in an earlier document, using suffix arrays or suffix trees."""
