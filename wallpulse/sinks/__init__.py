"""Document shapes and the collection store the reports write to."""
