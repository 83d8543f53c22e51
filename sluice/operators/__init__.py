"""DataFrame-to-DataFrame operators, parameterised by column. The plans compose them into jobs."""
