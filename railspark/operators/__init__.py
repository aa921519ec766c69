"""Set-based operators over the operations tables (DataFrame in, DataFrame out)."""
