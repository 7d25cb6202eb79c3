"""DataFrame-to-DataFrame operators over shoppers and purchases."""
