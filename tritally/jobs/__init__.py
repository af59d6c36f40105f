"""Jobs that write data: loaders, master table builds, reporting, exports and table maintenance."""
