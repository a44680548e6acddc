"""Jobs over a source folder: the model graph, table store, MRR runs and published builds."""
