"""DataFrame transformations. Monetary values remain exact decimals throughout."""
