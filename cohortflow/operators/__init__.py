"""DataFrame-to-DataFrame transformations.

Most are lazy and only build a query plan. Those that iterate or reuse an expensive intermediate
result evaluate it eagerly and write it to the shared checkpoint directory.
"""
