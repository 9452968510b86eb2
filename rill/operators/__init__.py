"""DataFrame-to-DataFrame operators: relational building blocks and the
domain jobs built from them."""
