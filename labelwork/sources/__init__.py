"""Readers and writers at the edges: text files, manifests, image folders, feature tables."""
