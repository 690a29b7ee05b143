"""Jobs and reports that chain the operators over stored raw tables."""
