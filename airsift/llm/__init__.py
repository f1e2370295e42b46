"""Text corpus preprocessing for language model training. Nothing else in the package depends on this subpackage."""
