"""DataFrame-to-DataFrame transformations that neither read input paths nor publish output."""
