{{streamed_silver}}
